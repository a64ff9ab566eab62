WITH states AS (
    SELECT *, if(_op = 'D', 'absent', json_array(city, postal_code, loyalty_tier, email, marketing_opt_in)::TEXT) AS state
    FROM {raw_customer}
    QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at ORDER BY _seq DESC) = 1
), turns AS (
    SELECT * FROM states QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY customer_id ORDER BY _loaded_at)
)
SELECT customer_id, city, postal_code, loyalty_tier, email, marketing_opt_in, _loaded_at AS valid_from,
    lead(_loaded_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to
FROM turns QUALIFY _op <> 'D'
