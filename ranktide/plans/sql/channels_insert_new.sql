SELECT *, false AS is_new FROM channels
UNION ALL
SELECT *, true FROM ({{channels_resolve_conflicts}}) ANTI JOIN channels USING (channel_id)
