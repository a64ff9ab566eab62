SELECT * FROM {raw_customer}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _loaded_at DESC, _seq DESC) = 1 AND _op <> 'D'
