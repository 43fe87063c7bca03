-- Won bookings per close month and record type.
SELECT date_trunc('month', close_date)::DATE AS month, record_type, count(*) AS deals,
       sum(total_amount) AS total_amount, sum(software_net) AS software_net
FROM deals WHERE stage = 'Closed Won'
GROUP BY ALL
