WITH RECURSIVE ${numbered_snapshots},
states AS (
    SELECT n, customer_id, if(churned, 'churned', coalesce('active:' || contract_type, 'active')) AS state FROM listed
),
moves AS (
    SELECT old.state, new.state AS target, count(*) / sum(count(*)) OVER (PARTITION BY old.state) AS rate
    FROM states old JOIN states new ON new.customer_id = old.customer_id AND new.n = old.n + 1
    GROUP BY old.state, new.state
),
rates AS (
    FROM moves
    UNION ALL
    SELECT DISTINCT state, state, if(state IN (SELECT state FROM moves), 0, 1) FROM states
),
steps(step_no, state_name, expected_customers) AS (
    SELECT 0, state, (count(*) FILTER (n = (SELECT max(n) FROM calendar)))::DOUBLE FROM states GROUP BY state
    UNION ALL
    SELECT step_no + 1, target, sum(expected_customers * rate)
    FROM steps JOIN rates ON state = state_name
    WHERE step_no < 12
    GROUP BY ALL
)
FROM steps
