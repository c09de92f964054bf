-- uses: curated_events
SELECT dataset, period, date_diff('month', event_date, arrival) AS months_late, count(*) AS event_count,
       sum(count(*)) OVER (PARTITION BY dataset, period ORDER BY months_late)
           / sum(count(*)) OVER (PARTITION BY dataset, period) AS complete_share
FROM curated_events
GROUP BY dataset, period, months_late
