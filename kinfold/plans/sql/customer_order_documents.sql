SELECT c_custkey, struct_pack(c_name, c_nationkey, c_acctbal, c_mktsegment) AS parent,
    list(struct_pack(o_orderkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority)
        ORDER BY o_orderkey) AS children
FROM customer JOIN orders ON o_custkey = c_custkey
GROUP BY ALL
