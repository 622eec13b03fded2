WITH links(link, target) AS (
    VALUES ('pos_order_line.order_id', 'order'), ('pos_order.session_id', 'session'),
           ('pos_order_line.product_id', 'product'), ('sale_order_line.product_id', 'product'),
           ('pos_order_line.create_uid', 'user'), ('sale_order_line.order_uid', 'user'),
           ('sale_order_line.create_uid', 'user'), ('journal_entry.created_by', 'document')
), children(link, key) AS (
    SELECT 'journal_entry.created_by', country || ' ' || trans_type || ' ' || created_by
    FROM journal_entry WHERE trans_type IN ('13', '14')
    UNION ALL SELECT 'pos_order_line.order_id', order_id FROM pos_order_line
    UNION ALL SELECT 'pos_order.session_id', session_id FROM pos_order
    UNION ALL SELECT 'pos_order_line.product_id', product_id FROM pos_order_line
    UNION ALL SELECT 'sale_order_line.product_id', product_id FROM sale_order_line
    UNION ALL SELECT 'pos_order_line.create_uid', create_uid FROM pos_order_line
    UNION ALL SELECT 'sale_order_line.order_uid', order_uid FROM sale_order_line
    UNION ALL SELECT 'sale_order_line.create_uid', create_uid FROM sale_order_line
), targets(target, key) AS (
    SELECT 'document', country || ' ' || obj_type || ' ' || doc_entry FROM ledger_document
    UNION ALL SELECT 'order', id FROM pos_order
    UNION ALL SELECT 'session', id FROM pos_session
    UNION ALL SELECT 'product', id FROM product_product
    UNION ALL SELECT 'user', id FROM res_users
), parents AS (
    SELECT link, key FROM links JOIN targets USING (target)
), dangling AS (
    FROM children ANTI JOIN parents USING (link, key)
), unused AS (
    FROM parents ANTI JOIN children USING (link, key)
)
SELECT link,
       (SELECT count(*) FROM children c WHERE c.link = l.link) AS child_rows,
       (SELECT count(*) FROM children c WHERE c.link = l.link AND key IS NULL) AS null_rows,
       (SELECT count(key) FROM dangling d WHERE d.link = l.link) AS dangling_rows,
       (SELECT count(DISTINCT key) FROM dangling d WHERE d.link = l.link) AS dangling_keys,
       (SELECT count(*) FROM unused u WHERE u.link = l.link) AS unused_parents
FROM links l
