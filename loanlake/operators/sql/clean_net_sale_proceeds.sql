-- uses: traced_records
SELECT record_id, sent.net_sale_proceeds AS raw_value, net_sale_proceeds FROM traced_records
