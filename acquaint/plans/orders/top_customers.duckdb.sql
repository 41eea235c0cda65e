WITH priced AS (
    SELECT *, coalesce(try_cast(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2)), 0) AS price
    FROM orders
)
SELECT n_name,
       CAST(row_number() OVER (PARTITION BY n_nationkey ORDER BY sum(price) DESC, c_custkey)
            AS INTEGER) AS customer_rank,
       c_custkey,
       c_name,
       CAST(sum(price) AS DECIMAL(28, 2)) AS order_value
FROM priced
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_nationkey, n_name, c_custkey, c_name
QUALIFY customer_rank <= 3
