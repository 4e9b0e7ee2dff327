WITH lateness AS (
    SELECT max(departs) OVER (ORDER BY msg_offset) - departs AS behind
    FROM topic
    WHERE departs IS NOT NULL
)
SELECT allowed_hours, count(behind) AS messages,
       count(*) FILTER (behind > to_hours(allowed_hours)) AS lost,
       lost / nullif(messages, 0) AS lost_share
FROM (SELECT unnest([1, 3, 6, 12, 24, 48, 96]) AS allowed_hours) LEFT JOIN lateness ON true
GROUP BY allowed_hours
