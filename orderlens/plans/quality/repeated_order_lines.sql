SELECT *, valor_unitario::DECIMAL(38, 2) * quantidade * (copies - 1) AS surplus_value
FROM (SELECT *, count(*) AS copies FROM pedidos GROUP BY ALL)
WHERE copies >= 2
