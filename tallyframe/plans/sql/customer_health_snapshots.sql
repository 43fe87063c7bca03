-- Customer risk figures tagged with the snapshot date 2026-07-15.
SELECT DATE '2026-07-15' AS snapshot_date, customer_id, customer_name, projects, total_hours, billable_hours, unbilled
FROM (
WITH rates AS (
    SELECT currency, max(rate) AS rate FROM fx_rates GROUP BY currency
), links AS (
    SELECT pid, customer_id FROM (
        SELECT w.work_item_id AS pid, l.account_id AS customer_id,
               row_number() OVER (PARTITION BY w.work_item_id ORDER BY l.link_id DESC NULLS LAST, l.account_id DESC NULLS LAST) AS rn
        FROM work_items w CROSS JOIN unnest(w.customer_links) AS t(l))
    WHERE rn = 1
), enriched AS (
    SELECT te.entry_id, te.external_id, wo.work_item_id, pr.work_item_id AS project_id, lk.customer_id,
           coalesce(pr.name, 'z - No Data') AS project_name,
           coalesce(regexp_replace(pr.project_type_id, '^/[^/]*/', ''), 'z - No Data') AS project_type,
           coalesce(regexp_replace(pr.project_size_id, '^/[^/]*/', ''), 'z - No Data') AS project_size,
           coalesce(wo.name, 'z - No Data') AS work_item_name,
           coalesce(regexp_replace(wo.conversion_type_id, '^/[^/]*/', ''),
                    regexp_replace(pr.conversion_type_id, '^/[^/]*/', ''), 'z - No Data') AS implementation_type,
           coalesce(regexp_replace(wo.phase_id, '^/[^/]*/', ''), 'z - No Data') AS phase,
           coalesce(regexp_replace(wo.track_status_id, '^/[^/]*/', ''), 'z - No Data') AS track_status,
           coalesce(wo.billable, 'z - No Data') AS billable,
           coalesce(regexp_replace(wo.utilization_category_id, '^/[^/]*/', ''), 'z - No Data') AS utilization_category,
           te.created_on, te.duration_value, te.regular_hours, te.charged, te.comment,
           coalesce(cb.display_name, 'z - No Data') AS created_by_name,
           coalesce(ab.display_name, 'z - No Data') AS approved_by_name,
           coalesce(rb.display_name, 'z - No Data') AS reported_by_name,
           coalesce(pm.display_name, 'z - No Data') AS project_manager_name,
           coalesce(regexp_replace(cb.region_id, '^/[^/]*/', ''), 'z-No Data') AS user_region,
           te.billing_currency,
           te.billing_rate * r_bill.rate AS billing_rate,
           te.cost_value * r_bill.rate AS cost_value,
           te.price_value * r_bill.rate AS price_value,
           wo.actual_cost * r_cost.rate AS work_item_actual_cost,
           pr.hourly_rate_currency, pr.services_net_currency,
           pr.remaining_services_hours AS p_remaining, pr.total_services_hours AS p_hours,
           pr.total_services_net * r_net.rate AS p_revenue, pr.hourly_rate * r_hr.rate AS p_rate,
           pr.actual_cost * r_net.rate AS p_cost,
           coalesce(cus.account_name, 'z - No Data') AS customer_name, cus.go_live_date AS customer_go_live_date,
           coalesce(regexp_replace(cus.tier_id, '^/[^/]*/', ''), 'z - No Data') AS customer_tier,
           coalesce(regexp_replace(cus.region_id, '^/[^/]*/', ''), 'z - No Data') AS customer_region,
           coalesce(regexp_replace(cus.status_id, '^/[^/]*/', ''), 'z - No Data') AS customer_status,
           pr.sysid, coalesce(regexp_replace(pr.state_id, '^/[^/]*/', ''), 'z - No Data') AS project_state,
           CAST(pr.start_date AS DATE) AS project_start_date, CAST(pr.due_date AS DATE) AS project_due_date,
           CAST(wo.created_on AS DATE) AS work_item_created_date
    FROM time_entries te
    LEFT JOIN work_items wo ON te.work_item_id = wo.work_item_id
    LEFT JOIN work_items pr ON coalesce(wo.project_id, te.project_id) = pr.work_item_id
    LEFT JOIN links lk ON lk.pid = pr.work_item_id
    LEFT JOIN accounts cus ON cus.account_id = lk.customer_id
    LEFT JOIN staff cb ON cb.staff_id = te.created_by
    LEFT JOIN staff ab ON ab.staff_id = te.approved_by
    LEFT JOIN staff rb ON rb.staff_id = te.reported_by
    LEFT JOIN staff pm ON pm.staff_id = wo.manager_id
    LEFT JOIN rates r_bill ON r_bill.currency = te.billing_currency
    LEFT JOIN rates r_cost ON r_cost.currency = wo.actual_cost_currency
    LEFT JOIN rates r_net ON r_net.currency = pr.services_net_currency
    LEFT JOIN rates r_hr ON r_hr.currency = pr.hourly_rate_currency
), dedup AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY entry_id, work_item_id
                                     ORDER BY (customer_go_live_date IS NOT NULL) DESC, project_id DESC NULLS LAST) AS rn
        FROM enriched)
    WHERE rn = 1 AND project_id IS NOT NULL
), stg AS (
    SELECT d.*,
           CAST(p_remaining AS DOUBLE) / count(*) OVER (PARTITION BY project_id) AS project_remaining_hours_spread,
           CAST(p_hours AS DOUBLE) / count(*) OVER (PARTITION BY project_id) AS project_service_hours_spread,
           CAST(p_revenue AS DOUBLE) / count(*) OVER (PARTITION BY project_id) AS project_revenue_spread,
           CAST(p_rate AS DOUBLE) / count(*) OVER (PARTITION BY project_id) AS project_hourly_rate_spread,
           CAST(p_cost AS DOUBLE) / count(*) OVER (PARTITION BY project_id) AS project_actual_cost_spread
    FROM dedup d
)
, per_project AS (
    SELECT project_id, customer_id, sum(duration_value) AS total_hours,
           sum(CASE WHEN coalesce(lower(trim(billable)) IN ('true', 't', 'yes', 'y', '1'), false) THEN duration_value ELSE 0 END) AS billable_hours,
           sum(price_value) AS price, sum(cost_value) AS cost, sum(project_revenue_spread) AS revenue,
           sum(project_remaining_hours_spread) AS remaining_hours,
           sum(CASE WHEN NOT coalesce(lower(trim(charged)) IN ('true', 't', 'yes', 'y', '1'), false) THEN price_value ELSE 0 END) AS unbilled
    FROM stg GROUP BY ALL
)
SELECT p.customer_id, coalesce(a.account_name, 'z - No Data') AS customer_name, count(*) AS projects,
       sum(revenue) AS revenue, sum(remaining_hours) AS remaining_hours, sum(price) AS price, sum(cost) AS cost,
       sum(total_hours) AS total_hours, sum(billable_hours) AS billable_hours, sum(unbilled) AS unbilled
FROM per_project p LEFT JOIN accounts a ON a.account_id = p.customer_id
GROUP BY p.customer_id, a.account_name
)
