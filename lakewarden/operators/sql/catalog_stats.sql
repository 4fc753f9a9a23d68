-- Dashboard counts over visible, active rows.
SELECT count(*) AS total,
       count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending,
       count(*) FILTER (WHERE lower(trim(status)) = 'approved') AS approved,
       count(*) FILTER (WHERE lower(trim(status)) = 'rejected') AS rejected
FROM data_discovery WHERE coalesce(is_active, false) AND coalesce(is_visible, false)
