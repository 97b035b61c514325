SELECT c_custkey AS client_identifier, c_name AS client_name, c_mktsegment AS segment,
       o_orderkey AS order_id, o_totalprice AS total_price
FROM customer JOIN orders ON c_custkey = o_custkey
WHERE c_mktsegment IN ('AUTOMOBILE', 'BUILDING')
