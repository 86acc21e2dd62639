SELECT 'O-' || o_orderkey AS ordernumber, struct_pack(o_orderdate, o_orderstatus) AS parent,
    list(image ORDER BY pos) AS children
FROM orders JOIN (
    SELECT l_orderkey, min(n) AS pos, arg_max(struct_pack(l_linenumber, l_partkey, l_extendedprice,
        l_quantity), n) AS image
    FROM (
        SELECT *, row_number() OVER (
            ORDER BY l_shipdate NULLS FIRST, l_linenumber, l_partkey NULLS FIRST, l_extendedprice NULLS FIRST,
                l_quantity NULLS FIRST
        ) AS n
        FROM lineitem
        WHERE l_linenumber IS NOT NULL
    )
    GROUP BY l_orderkey, l_linenumber
) ON l_orderkey = o_orderkey
GROUP BY ALL
