"""Generate synthetic test data for many clients with purchases across the salon network."""

import random
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import line, make_profile, salon
from tests.support import create_source_table, write_tables


def write_shoppers(output_dir: Path, n_clients: int, lines_each: int) -> str:
    """Write source tables with ``lines_each`` order lines per client over 12 models and 4 salons."""
    rng = random.Random(0)
    salon_codes = ["A1", "A2", "B1", "B2"]
    client_ids = [md5(b"%d" % i).hexdigest() for i in range(n_clients)]
    data_dir = write_tables(
        output_dir,
        salons=[salon(code, code[0]) for code in salon_codes],
        customer_profiles=[
            make_profile(client_id, "NOWY", age=30) for client_id in client_ids[:200]
        ],
    )
    templates = [
        line(100 + model, product_name=f"Model {model}", sale_team=code, order_date=day)
        for model in range(12)
        for code in salon_codes
        for day in ("2024-03-01", "2024-12-01", "2025-05-01")
    ]
    line_client_ids = rng.sample(client_ids * lines_each, n_clients * lines_each)
    lines = create_source_table("order_lines", templates).take(
        rng.choices(range(len(templates)), k=len(line_client_ids))
    )
    column_index = lines.schema.get_field_index("client_unique_id")
    order_lines = lines.set_column(
        column_index, "client_unique_id", pa.array(line_client_ids)
    )
    pq.write_table(order_lines, output_dir / "order_lines.parquet")
    return data_dir
