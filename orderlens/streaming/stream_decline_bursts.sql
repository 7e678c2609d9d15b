SELECT id_pedido, processed_at AS alert_time, min(processed_at) OVER recent AS first_time,
       count(*) OVER recent AS decline_count
FROM (SELECT DISTINCT id_pedido, processed_at FROM payments WHERE NOT status)
WHERE id_pedido IS NOT NULL AND processed_at IS NOT NULL
WINDOW recent AS (PARTITION BY id_pedido ORDER BY processed_at RANGE INTERVAL 600 SECONDS PRECEDING)
QUALIFY decline_count >= 3
