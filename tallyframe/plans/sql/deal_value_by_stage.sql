-- Deal counts and value per stage, close month and currency.
SELECT stage, date_trunc('month', close_date)::DATE AS month, currency, count(*) AS deals, sum(total_amount) AS amount,
       count(*) FILTER (WHERE coalesce(total_amount, 0) = 0) AS zero_amount_deals,
       avg(subscription_term) AS avg_term
FROM deals
GROUP BY ALL
