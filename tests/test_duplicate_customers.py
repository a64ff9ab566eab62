import random

from chronomart.reports.customers import find_duplicate_groups
from chronomart.session import create_literal_df
from tests.support import collect_as_dict


def test_duplicate_groups_handle_long_chains_and_skewed_values(spark, at_both_sizes):
    chain_ids = random.Random(7).sample(range(100, 160), 60)
    rows = [(key, f"e{i // 2}", f"p{(i + 1) // 2}") for i, key in enumerate(chain_ids)]
    rows += [(key, "shared", None) for key in range(200, 300)]
    singletons = [
        (1, "", ""),
        (2, "", None),
        (3, None, None),
        (4, "same", None),
        (5, None, "same"),
    ]
    customers_df = create_literal_df(
        spark, rows + singletons, "customer_id BIGINT, email STRING, phone STRING"
    )

    expected = dict.fromkeys(chain_ids, (100, 60)) | dict.fromkeys(
        range(200, 300), (200, 100)
    )
    expected |= {key: (key, 1) for key, _, _ in singletons}
    assert (
        collect_as_dict(
            find_duplicate_groups(customers_df), "customer_id", "(group_id, group_size)"
        )
        == expected
    )
