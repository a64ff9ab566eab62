WITH states AS (
    SELECT *, if(_op = 'D', 'absent', json_array(city, postal_code, loyalty_tier, email, marketing_opt_in)::TEXT) AS state
    FROM {customers_at_each_run}
), turns AS (
    SELECT customer_id, run_time, _op = 'D' AS is_deleted, if(_op = 'D', run_time, _loaded_at) AS valid_from,
        struct_pack(
            first_name, last_name, email, phone, city, country, postal_code, loyalty_tier, sign_up_date, marketing_opt_in
        ) AS person
    FROM states
    QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY customer_id ORDER BY run_time)
), versions AS (
    SELECT *, if(is_deleted, lag(person) OVER life, person) AS shown,
        lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER life AS valid_to
    FROM turns WINDOW life AS (PARTITION BY customer_id ORDER BY run_time)
)
SELECT customer_id, shown.*, valid_from, valid_to, is_deleted FROM versions
