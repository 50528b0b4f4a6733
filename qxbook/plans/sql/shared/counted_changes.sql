-- Each dated change to a known status once, with its time in UTC.
SELECT DISTINCT *, make_timestamp(epoch_us(changed_at)) AS utc_time
FROM status_changes
WHERE changed_at IS NOT NULL AND new_status IN ('Active', 'Expired', 'Claimed')
