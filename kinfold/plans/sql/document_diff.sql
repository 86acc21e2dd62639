SELECT order_id,
    CASE WHEN old_parent IS NULL THEN 'added' WHEN new_parent IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old_parent IS DISTINCT FROM new_parent AS parent_changed,
    len(new_lines) - len(kept_new) AS lines_added,
    len(old_lines) - len(kept_old) AS lines_removed,
    len([line FOR line IN kept_new IF NOT list_contains(kept_old, line)]) AS lines_updated,
    [line.id FOR line IN kept_old] <> [line.id FOR line IN kept_new] AS reordered
FROM (
    SELECT *,
        [line FOR line IN old_lines IF list_contains(new_ids, line.id)] AS kept_old,
        [line FOR line IN new_lines IF list_contains(old_ids, line.id)] AS kept_new
    FROM (
        SELECT order_id, was.parent AS old_parent, now.parent AS new_parent,
            coalesce(was.children, []) AS old_lines, [line.id FOR line IN was.children] AS old_ids,
            coalesce(now.children, []) AS new_lines, [line.id FOR line IN now.children] AS new_ids
        FROM (FROM final_documents WHERE history = 'before march' AND parent IS NOT NULL) AS was
        FULL JOIN (FROM final_documents WHERE history = 'feeds' AND parent IS NOT NULL) AS now USING (order_id)
    )
)
WHERE old_parent IS DISTINCT FROM new_parent OR old_lines IS DISTINCT FROM new_lines
