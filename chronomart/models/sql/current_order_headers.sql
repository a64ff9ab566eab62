SELECT * FROM {raw_order_header}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC, _seq DESC) = 1 AND _op <> 'D'
