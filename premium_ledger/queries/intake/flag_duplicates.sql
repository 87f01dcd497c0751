SELECT policy_number,
       EXISTS (FROM accepted a WHERE a.policy_number = n.policy_number) AS is_accepted,
       EXISTS (FROM accepted a WHERE a.policy_number = n.policy_number)
       OR EXISTS (FROM staging s WHERE s.policy_number = n.policy_number AND s.processed_flag = 1)
           AS is_duplicate
FROM (SELECT policy_number FROM policies UNION SELECT policy_number FROM desk_requests) n
WHERE policy_number IS NOT NULL
