WITH RECURSIVE present AS (
    SELECT DISTINCT id_cliente, produto, uf, date_trunc('hour', data_pedido) AS clock_hour
    FROM usable_lines
    WHERE id_pedido IN (SELECT id_pedido FROM payments WHERE fraude)
), links AS (
    SELECT DISTINCT a.id_cliente, b.id_cliente AS other
    FROM present a JOIN present b USING (produto, uf, clock_hour)
    WHERE a.id_cliente <> b.id_cliente
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.id_cliente, links.other
    FROM reached JOIN links ON links.id_cliente = reached.other
)
SELECT id_cliente, min(other) AS ring_id, count(*) AS ring_size FROM reached GROUP BY ALL
