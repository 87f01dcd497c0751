-- uses: booked_lines
WITH signed AS (
    SELECT year(journal_date)::INT AS fiscal_year, coalesce(cpc_id, 0) AS cpc_id, account_code,
           if(dr_cr = 1, amount_lc, -amount_lc) AS debited
    FROM booked_lines WHERE account_code BETWEEN 4616 AND 4618 OR account_code BETWEEN 5001 AND 5003
)
SELECT fiscal_year, cpc_id,
       coalesce(sum(debited) FILTER (account_code < 5000), 0)::DECIMAL(28,5) AS commission,
       coalesce(sum(-debited) FILTER (account_code > 5000), 0)::DECIMAL(28,5) AS revenue,
       commission::DOUBLE / nullif(revenue, 0)::DOUBLE AS expense_ratio
FROM signed GROUP BY CUBE (fiscal_year, cpc_id) HAVING count(*) > 0
