-- Current offer of each application with at least one offer.
SELECT application_id, offer_id, version, status, sent_at, resolved_at, starts_at, offers_made
FROM (
    SELECT application_id, o.offer_id, o.version, o.status, o.sent_at, o.resolved_at, o.starts_at,
           CAST(len(offers) AS BIGINT) AS offers_made,
           row_number() OVER (PARTITION BY application_id ORDER BY o.version DESC NULLS LAST, o.offer_id DESC NULLS LAST) AS rn
    FROM job_applications CROSS JOIN unnest(offers) AS t(o)
)
WHERE rn = 1
