-- Aggregates: all measures of a group of customers. Means are rounded in whole cents or tenths.
count(*) AS customers,
sum(if(churned, 1, 0))::BIGINT AS churners,
sum(if(NOT churned, 1, 0))::BIGINT AS retained,
${churn_rate} AS churn_rate,
(sign(sum(monthly_charges)) * (((abs(sum(monthly_charges)) * 200)::BIGINT + count(*)) // (2 * count(*))) * 0.01)
    ::DECIMAL(10, 2) AS mean_monthly,
(sign(sum(total_charges)) * (((abs(sum(total_charges)) * 200)::BIGINT + count(*)) // (2 * count(*))) * 0.01)
    ::DECIMAL(12, 2) AS mean_total,
(sign(sum(tenure)) * (((abs(sum(tenure)) * 20)::BIGINT + count(*)) // (2 * count(*))) * 0.1)
    ::DECIMAL(11, 1) AS mean_tenure,
sum(monthly_charges)::DECIMAL(22, 2) AS monthly,
sum(total_charges)::DECIMAL(22, 2) AS lifetime,
sum(if(churned, monthly_charges, 0))::DECIMAL(22, 2) AS churned_monthly,
sum(if(churned, total_charges, 0))::DECIMAL(22, 2) AS churned_lifetime
