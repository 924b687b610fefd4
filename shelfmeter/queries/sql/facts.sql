-- One row per human visit row and item, with the visit's own columns.
SELECT f.*, v.location_country AS visitor_country, v.idvisitor, v.referer_type, v.config_device_type
FROM visit_item_flags f
JOIN judged_visits v USING (idsite, year, month, idvisit)
WHERE v.is_human
