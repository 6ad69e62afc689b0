-- uses: master_ids, ordered_ids
SELECT
    master_name, raw_id, order_rows,
    (
        SELECT min(m.raw_id)
        FROM master_ids m
        WHERE m.master_name = o.master_name
            AND translate(m.id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                = translate(o.id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) AS suggested_id
FROM (SELECT *, count(*) AS order_rows FROM ordered_ids WHERE id IS NOT NULL GROUP BY ALL) o
ANTI JOIN master_ids USING (master_name, raw_id)
