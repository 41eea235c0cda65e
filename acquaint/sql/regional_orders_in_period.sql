-- Orders, buyers and order value per region, from :start up to but excluding :stop.
-- Orders are summed per customer first, so a customer with very many is one row in the joins.
WITH buyers AS (
    SELECT o_custkey,
           count(*) AS order_count,
           sum(coalesce(try_cast(o_totalprice AS DECIMAL(18, 2)), 0)) AS order_value
    FROM orders
    WHERE o_orderdate >= :start AND o_orderdate < :stop
    GROUP BY o_custkey
)
SELECT r_name,
       sum(order_count) AS order_count,
       count(*) AS buyer_count,
       CAST(sum(order_value) AS DECIMAL(28, 2)) AS order_value
FROM buyers
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name
