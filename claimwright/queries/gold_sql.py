"""SQL equivalents of the Gold queries."""

from claimwright.queries.common_sql import HISTORY_CTES, LAKEHOUSE_CTES, quotient

GOLD_FACT_CLAIM = f"WITH {LAKEHOUSE_CTES} FROM fact"

GOLD_DIM_DATE = f"""
WITH {LAKEHOUSE_CTES}
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS calendar_year,
    month(full_date)::INT AS calendar_month, strftime(full_date, '%Y-%m') AS year_month
FROM dim_date"""

GOLD_DIM_PROVIDER = f"WITH {LAKEHOUSE_CTES} FROM dim_provider"

GOLD_MONTHLY_CLAIMS = f"""
WITH {LAKEHOUSE_CTES}
SELECT *, {quotient("claim_payment_amount", "claim_count")} AS average_payment_per_claim
FROM monthly_claims"""

GOLD_PROVIDER_CLAIMS = f"WITH {LAKEHOUSE_CTES} FROM provider_claims"

TOP_PROVIDERS_BY_PAYMENT = f"""
WITH {LAKEHOUSE_CTES}
SELECT row_number() OVER (ORDER BY claim_payment_amount DESC, provider_key, claim_type)::INT AS position,
    provider_id_type, provider_id, claim_type, claim_count, claim_payment_amount
FROM provider_claims JOIN dim_provider ON primary_provider_key = provider_key
QUALIFY position <= 20"""

CLAIM_MEASURES_BY_SLICE = f"""
WITH {LAKEHOUSE_CTES}
SELECT coalesce(fact.claim_year::VARCHAR, 'ALL') AS claim_year,
    coalesce(fact.claim_type, 'ALL') AS claim_type,
    coalesce(dim_provider.provider_id_type, 'ALL') AS provider_id_type,
    count(*) AS claim_count, sum(line_count)::BIGINT AS claim_lines,
    sum(claim_payment_amount) AS claim_payment,
    {quotient("sum(claim_payment_amount)", "count(*)")} AS average_payment
FROM fact JOIN dim_provider ON primary_provider_key = provider_key
GROUP BY CUBE (fact.claim_year, fact.claim_type, dim_provider.provider_id_type) HAVING count(*) > 0"""

OPERATIONS_SOURCE_RECONCILIATION = f"""
WITH {LAKEHOUSE_CTES}
SELECT claim_key,
    CASE WHEN fact.claim_id IS NULL THEN 'NOT_IN_SOURCE' WHEN book.claim_id IS NULL THEN 'NOT_IN_OPERATIONS'
        WHEN source_cms_payment_amount != claim_payment_amount THEN 'PAYMENT'
        WHEN fact.claim_from_date != book.claim_from_date OR fact.claim_thru_date != book.claim_thru_date
            THEN 'DATES'
        WHEN coalesce(fact.primary_provider_id, 'UNKNOWN_PROVIDER') != book.primary_provider_id
            THEN 'PROVIDER' END AS issue,
    claim_payment_amount AS source_payment, source_cms_payment_amount AS booked_payment,
    coalesce(booked_payment, 0)::DECIMAL(19, 2) - coalesce(source_payment, 0) AS difference
FROM fact FULL JOIN claim_operations AS book USING (claim_key)
WHERE issue IS NOT NULL"""

UNMATCHED_MEMBER_YEARS = f"""
WITH {LAKEHOUSE_CTES}, {HISTORY_CTES}
SELECT bene_id, claim_year, count(*) AS claim_count, sum(claim_payment_amount) AS claim_payment_amount,
    (SELECT max(beneficiary_year) FROM history
        WHERE history.bene_id = fact.bene_id AND beneficiary_year < claim_year) AS last_enrolled_year
FROM fact
WHERE NOT EXISTS (FROM history WHERE history.bene_id = fact.bene_id AND beneficiary_year = claim_year)
GROUP BY bene_id, claim_year"""

MEMBER_YEAR_SPEND = rf"""
WITH {LAKEHOUSE_CTES}, {HISTORY_CTES},
    enrolled AS (
        SELECT beneficiary_year, coalesce(state_code, 'UNKNOWN') AS state_code,
            try_cast(regexp_extract(bene_hi_cvrage_tot_mons, '^\d+$') AS INT) AS months,
            (SELECT [count(*), coalesce(sum(claim_payment_amount), 0)] FROM fact
                WHERE fact.bene_id = history.bene_id AND claim_year = beneficiary_year) AS spend
        FROM history WHERE bene_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY bene_id, beneficiary_year ORDER BY record_id DESC) = 1)
SELECT beneficiary_year, state_code, count(*) AS members,
    count(*) FILTER (spend[1] > 0) AS members_with_claims,
    sum(if(months <= 12, months, 0))::BIGINT AS member_months, sum(spend[1])::BIGINT AS claim_count,
    sum(spend[2]) AS claim_payment_amount,
    {quotient("claim_payment_amount", "member_months")} AS payment_per_member_month
FROM enrolled GROUP BY beneficiary_year, state_code"""

MEMBER_COST_CONCENTRATION = f"""
WITH {LAKEHOUSE_CTES},
    costs AS (
        SELECT bene_id, claim_year, count(*) AS claims, sum(claim_payment_amount) AS cost,
            100 * (rank() OVER (PARTITION BY claim_year ORDER BY cost DESC) - 1)
                // count(*) OVER (PARTITION BY claim_year) AS dearer
        FROM fact GROUP BY bene_id, claim_year),
    tiers AS (
        SELECT *, CASE WHEN dearer < 1 THEN 'TOP_1' WHEN dearer < 5 THEN 'TOP_5' WHEN dearer < 20 THEN 'TOP_20'
            WHEN dearer < 50 THEN 'TOP_50' ELSE 'REST' END AS tier
        FROM costs)
SELECT own.claim_year, own.tier, coalesce(later.tier, 'NONE') AS next_tier, count(*) AS members,
    sum(own.claims)::BIGINT AS claim_count, sum(own.cost) AS payment, coalesce(sum(later.cost), 0) AS next_payment
FROM tiers AS own LEFT JOIN tiers AS later ON later.bene_id = own.bene_id AND later.claim_year = own.claim_year + 1
GROUP BY ALL"""
