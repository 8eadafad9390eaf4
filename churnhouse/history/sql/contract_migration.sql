WITH ${numbered_snapshots}
SELECT
    old.contract_type AS from_contract,
    new.contract_type AS to_contract,
    count(*) AS step_count,
    count(DISTINCT old.customer_id) AS customer_count,
    count(*) FILTER (new.churned) AS churned_steps,
    sum(new.monthly_charges - old.monthly_charges)::DECIMAL(22, 2) AS monthly_change,
    count(*) / sum(count(*)) OVER (PARTITION BY old.contract_type) AS step_share
FROM listed old JOIN listed new ON new.customer_id = old.customer_id AND new.n = old.n + 1
WHERE NOT old.churned
GROUP BY old.contract_type, new.contract_type
