WITH seen AS (
    SELECT customer_id, run_time, struct_pack(
        first_name, last_name, email, phone, city, country, postal_code, loyalty_tier, sign_up_date, marketing_opt_in
    ) AS person
    FROM {customers_at_each_run} WHERE _op <> 'D'
), turns AS (
    SELECT * FROM seen QUALIFY person IS DISTINCT FROM lag(person) OVER (PARTITION BY customer_id ORDER BY run_time)
)
SELECT customer_id, person.*, run_time AS valid_from,
    lead(run_time, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY customer_id ORDER BY run_time) AS valid_to
FROM turns
