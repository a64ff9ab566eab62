SELECT 'raw_customer' AS feed, 'customer_id' AS id_column, customer_id AS id, _loaded_at, _seq, _op FROM {raw_customer}
UNION SELECT 'raw_truck', 'truck_id', truck_id, _loaded_at, _seq, _op FROM {raw_truck}
UNION SELECT 'raw_location', 'location_id', location_id, _loaded_at, _seq, _op FROM {raw_location}
UNION SELECT 'raw_menu_item', 'menu_item_id', menu_item_id, _loaded_at, _seq, _op FROM {raw_menu_item}
UNION SELECT 'raw_order_header', 'order_id', order_id, _loaded_at, _seq, _op FROM {raw_order_header}
UNION SELECT 'raw_order_line', 'order_line_id', order_line_id, _loaded_at, _seq, _op FROM {raw_order_line}
