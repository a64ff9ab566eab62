SELECT * FROM {raw_truck}
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY _loaded_at DESC, _seq DESC) = 1 AND _op <> 'D'
