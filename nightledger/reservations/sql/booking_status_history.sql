WITH linked AS (
    SELECT *, lag(new_status) OVER (PARTITION BY booking_id ORDER BY seq) AS status_before
    FROM (SELECT DISTINCT * FROM booking_changes)
), numbered AS (
    SELECT *,
        count_if(status_before IS DISTINCT FROM new_status) OVER (PARTITION BY booking_id ORDER BY seq) AS period
    FROM linked
)
SELECT booking_id, min(seq) AS from_seq, new_status AS booking_status,
    arg_min(changed_at, seq) AS valid_from,
    lead(arg_min(changed_at, seq)) OVER (PARTITION BY booking_id ORDER BY period) AS valid_to,
    count(*) AS change_count,
    count(status_before) FILTER (status_before IS DISTINCT FROM old_status) AS broken_links
FROM numbered
GROUP BY booking_id, period, new_status
