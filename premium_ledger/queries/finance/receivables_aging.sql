WITH unpaid AS (
    SELECT customer_id, due_date, DATE '2024-02-01' - due_date AS age,
           round(due_amount::DECIMAL(19,5) * exrate, 5) AS due
    FROM invoices WHERE trt_code = 6 AND due_amount > 0
)
SELECT customer_id, p.name AS customer_name, count(*) AS open_invoices,
       sum(if(age <= 0, due, 0))::DECIMAL(28,5) AS not_due,
       sum(if(age BETWEEN 1 AND 30, due, 0))::DECIMAL(28,5) AS days_1_30,
       sum(if(age BETWEEN 31 AND 60, due, 0))::DECIMAL(28,5) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, due, 0))::DECIMAL(28,5) AS days_61_90,
       sum(if(age > 90, due, 0))::DECIMAL(28,5) AS over_90,
       sum(due)::DECIMAL(28,5) AS total_due, min(due_date) AS oldest_due_date
FROM unpaid LEFT JOIN parties p ON p.id = customer_id
GROUP BY ALL
