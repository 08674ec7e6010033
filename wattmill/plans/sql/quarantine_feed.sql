WITH $feed_cells
SELECT record_id, name AS field_name, field AS raw_value, meter_id, arrived_at FROM feed_cells WHERE unreadable
