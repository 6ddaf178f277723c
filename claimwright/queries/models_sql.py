"""SQL equivalent of the chain-ladder reserve query, the only model expressible in SQL."""

UNPAID_CLAIM_RESERVES = """
WITH claims AS (
    SELECT claim_type, strftime(claim_from_date, '%Y-%m') AS service_month,
        datediff('month', claim_from_date, DATE '2023-12-31')::INT AS age_months,
        datediff('month', claim_from_date, payment_date) AS own_lag,
        if(payment_date <= DATE '2023-12-31', paid_amount, 0) AS paid
    FROM claim_operations WHERE claim_from_date <= DATE '2023-12-31'),
factors AS (
    SELECT claim_type, lag, coalesce(
        sum(paid) FILTER (own_lag <= lag + 1)::DOUBLE / nullif(sum(paid) FILTER (own_lag <= lag), 0)::DOUBLE, 1)
        AS factor
    FROM (SELECT *, unnest(range(age_months)) AS lag FROM claims) GROUP BY ALL),
months AS (SELECT claim_type, service_month, age_months, sum(paid) AS paid_to_date FROM claims GROUP BY ALL)
SELECT months.*, coalesce(product(factor ORDER BY lag DESC), 1) AS development_factor,
    paid_to_date::DOUBLE * (development_factor - 1) AS reserve_amount
FROM months LEFT JOIN factors ON factors.claim_type = months.claim_type AND lag >= age_months
GROUP BY months.claim_type, service_month, age_months, paid_to_date"""
