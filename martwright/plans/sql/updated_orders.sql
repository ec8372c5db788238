-- The staged orders after the change feed. The updated item fact is the ordinary one over these.
SELECT * EXCLUDE (update_id, changed_at) FROM latest_order_updates
UNION ALL
SELECT * FROM stg_orders ANTI JOIN latest_order_updates USING (order_id)
