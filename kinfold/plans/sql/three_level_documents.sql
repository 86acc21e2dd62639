SELECT c_custkey, c_name, list(struct_pack(o_orderkey, o_orderstatus, line_list) ORDER BY o_orderkey) AS order_list
FROM customer
JOIN orders ON o_custkey = c_custkey
JOIN (
    SELECT l_orderkey, list(struct_pack(l_linenumber, l_partkey, l_quantity) ORDER BY l_linenumber) AS line_list
    FROM (
        FROM lineitem
        WHERE l_linenumber IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate DESC, l_partkey DESC, l_quantity DESC
        ) = 1
    )
    GROUP BY l_orderkey
) ON l_orderkey = o_orderkey
GROUP BY ALL
