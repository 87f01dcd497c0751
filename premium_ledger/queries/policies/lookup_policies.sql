-- uses: insured_policies
WITH first_subjects AS (
    SELECT id, subject.serial, subject.description
    FROM (SELECT id, unnest(subjects) AS subject FROM insured_policies)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY subject.serial NULLS LAST, subject.description NULLS LAST) = 1
)
SELECT r.id AS request_id, p.id IS NOT NULL AS found, p.id AS policy_id, p.currency, p.net_premium,
       c.name AS customer_name, s.serial AS subject_serial, s.description AS subject_description
FROM (SELECT DISTINCT id, policy_number FROM desk_requests WHERE kind = 'find') r
LEFT JOIN insured_policies p USING (policy_number)
LEFT JOIN first_subjects s ON s.id = p.id
LEFT JOIN parties c ON c.id = p.acc_customer_id
