WITH scored AS (
    SELECT churn_rate_percent AS score, later.churned AS outcome
    FROM staged_customers staged
    JOIN (${service_churn_correlation}) bundle
        ON bundle.internet_service = staged.internet_service
        AND bundle.online_security IS NOT DISTINCT FROM staged.online_security
        AND bundle.tech_support IS NOT DISTINCT FROM staged.tech_support
    JOIN (${clean_customers}) later USING (customer_id)
    WHERE NOT staged.churned AND later.churned IS NOT NULL
)
SELECT
    cut.score,
    count(*) AS targeted,
    count(*) FILTER (outcome) AS caught,
    caught / targeted AS hit_rate,
    caught / (SELECT nullif(count(*), 0) FROM scored WHERE outcome) AS recall,
    (targeted - caught) / (SELECT nullif(count(*), 0) FROM scored WHERE NOT outcome) AS false_positive_rate
FROM (SELECT DISTINCT score FROM scored) cut JOIN scored ON scored.score >= cut.score
GROUP BY cut.score
