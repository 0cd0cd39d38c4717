WITH
-- include active_stays
, cohorts AS (
    SELECT guest_id, date_trunc('month', min(booking_date))::DATE AS cohort_month
    FROM stays JOIN guests USING (guest_id)
    GROUP BY ALL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_guests FROM cohorts
)
SELECT cohort_month, date_diff('month', cohort_month, booking_date) AS months_since, cohort_guests,
    count(DISTINCT guest_id) AS active_guests,
    round((100000 * active_guests // nullif(cohort_guests, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS retention_pct
FROM stays JOIN sized USING (guest_id)
GROUP BY cohort_month, months_since, cohort_guests
