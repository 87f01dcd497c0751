-- uses: booked_lines
WITH entries AS (
    SELECT agent_id, journal_date, trn_id,
           coalesce(sum(amount_lc) FILTER (dr_cr = 2), 0)::DECIMAL(28,5) AS earned,
           coalesce(sum(amount_lc) FILTER (dr_cr = 1), 0)::DECIMAL(28,5) AS paid
    FROM booked_lines WHERE account_code = 4508 AND agent_id IS NOT NULL
    GROUP BY ALL
)
SELECT agent_id, journal_date, trn_id, row_number() OVER so_far AS entry_no, earned, paid,
       (sum(earned - paid) OVER so_far)::DECIMAL(28,5) AS balance
FROM entries WINDOW so_far AS (PARTITION BY agent_id ORDER BY journal_date, trn_id)
