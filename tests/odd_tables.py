"""Copies of the input tables with edge-case rows added. All added rows, including chat turns, are synthetic."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
BIG_ID = 2**40
MIDNIGHT = datetime(2024, 5, 1, tzinfo=UTC)
VALID_LINE = "63,1,1,145,233,1,2,150,0,2.3,3,0.0,6.0,0"
NON_FINITE_VALUES = (NAN, INF, -INF, None)
INVALID_DECIMALS = (
    "3\n",
    "\t3",
    "+3",
    "3.",
    ".5",
    "3e0",
    "NaN",
    "Infinity",
    "3d",
    "٣",
    "3 3",
    "-",
    " 3",
)
SAMPLES = [
    f"{genotype}{replicate}" for genotype in ("wt", "ko") for replicate in range(1, 6)
]
NULL_SAMPLE_COUNTS = dict.fromkeys(SAMPLES)

# Table name -> (column that needs a new ID, overrides). Each override derives one edge-case row from the first row.
EDGE_CASE_OVERRIDES = {
    "heart_exams": (
        "exam_id",
        [{column: value} for column in ("age", "cp") for value in NON_FINITE_VALUES]
        + [{"ca": text} for text in (*INVALID_DECIMALS, "  03.00 ", "-0")]
        + [
            {"sex": -0.0},
            {"cp": 1.5},
            {"cp": 1e300},
            {"hd": 5},
            {"hd": -1},
            {"clinic_id": BIG_ID},
        ]
        + [{"hd": i % 2} for i in range(400)],
    ),
    "heart_lines": (
        "line_id",
        [
            {"line": VALID_LINE.replace("63", text, 1)}
            for text in (*INVALID_DECIMALS, " ? ", "", "-0", '"63"')
        ]
        + [
            {"line": line}
            for line in (
                "",
                "," * 13,
                VALID_LINE + ",",
                VALID_LINE + "\r",
                VALID_LINE[:-1] + "x",
            )
        ],
    ),
    "churn_accounts": (
        "customer_id",
        [
            {"total_charges": text}
            for text in (*INVALID_DECIMALS, "", "   ", " -1.50 ", None)
        ]
        + [{"monthly_charges": value} for value in (INF, None)]
        + [
            {"gender": text}
            for text in ("", " ", "_", "é", "é", "Ａ", "\U0001f600", "a.b`c'")
        ]
        + [{"churn": text} for text in ("yes", " Yes", "")],
    ),
    "credit_accounts": (
        "account_id",
        [{"bill_amt1": value} for value in (*NON_FINITE_VALUES, -0.0, 0.0)]
        + [{"education": 0}, {"marriage": None}, {"default_payment_next_month": 2}],
    ),
    "mice": (
        "mouse_id",
        [
            {column: value}
            for column in ("weight", "size", "tail", "dose", "effectiveness")
            for value in NON_FINITE_VALUES
        ]
        + [
            {"weight": 0.0},
            {"weight": -0.0},
            {"dose": -3.0},
            {"dose": 7.0},
            {"obese": 2},
        ]
        + [
            {"colony_id": BIG_ID, "weight": 20.1, "size": size}
            for size in (8.0, 9.0, 9.5)
        ]
        + [
            {"colony_id": BIG_ID + 1, "weight": weight, "size": 9.1}
            for weight in (19.0, 20.3, 27.7)
        ],
    ),
    "wide_samples": (
        "sample_id",
        [{"y": value} for value in NON_FINITE_VALUES]
        + [{"x": [value] + [0.5] * 199} for value in NON_FINITE_VALUES]
        + [
            {"x": values}
            for values in (None, [], [1.0] * 14, [0.1, 0.2, -0.3] * 5, [1.0] * 201)
        ],
    ),
    "model_scores": (
        "case_id",
        [{"score": value} for value in (*NON_FINITE_VALUES, -0.0, 0.0, 0.5, -4.0, 9.0)]
        + [
            {"label": 2},
            {"model": "", "label": 1},
            {"model": "unusable", "label": None},
        ]
        + [
            {"model": "crowded", "label": i % 3 % 2, "score": 0.3 + i * 1e-9}
            for i in range(50)
        ],
    ),
    "company_quotes": (
        "quote_id",
        [{"price": value} for value in NON_FINITE_VALUES]
        + [
            {"company_id": BIG_ID, "quoted_at": MIDNIGHT, "price": i % 97 / 100}
            for i in range(9_000)
        ]
        + [{"company_id": BIG_ID, "quoted_at": MIDNIGHT - timedelta(microseconds=1)}]
        + [{"company_id": BIG_ID + 1, "price": None}, {"company_id": BIG_ID + 2}],
    ),
    "phrases": (
        "phrase_id",
        [
            {column: text}
            for column in ("prompt", "answer")
            for text in (None, "", " \t\r\n", " ", "<EOS> x\x0bx")
        ],
    ),
    "documents": (
        "doc_id",
        [{"text": text} for text in (None, "", "<UNK> Ａ \U0001f600\r\n<EOS>")],
    ),
    "chat_messages": (
        "message_id",
        [
            {"session_id": "", "turn": turn, "role": role, "text": text}
            for turn, role, text in [
                (0, "human", "first"),
                (0, "human", None),
                (2, "system", "be brief"),
                (3, "Human", "other role"),
                (70, "human", "a\nb \U0001f600"),
                (71, "system", None),
                (2_000_000_000, "human", "edited away"),
                (2_000_000_000, "ai", "edit"),
                (2_000_000_001, "human", "last"),
            ]
        ],
    ),
    "gene_counts": (
        None,
        [
            {"plate_id": BIG_ID, "study_id": BIG_ID, **NULL_SAMPLE_COUNTS, "wt1": 5},
            {
                "plate_id": BIG_ID + 1,
                "study_id": BIG_ID + 1,
                **NULL_SAMPLE_COUNTS,
                "wt1": 0,
                "ko1": -3,
            },
            {"plate_id": BIG_ID + 2, "study_id": BIG_ID + 2, **NULL_SAMPLE_COUNTS},
            {
                "plate_id": BIG_ID + 3,
                "study_id": BIG_ID + 3,
                "gene": "Gene1",
                **dict.fromkeys(SAMPLES, 7),
            },
        ],
    ),
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    shutil.copy(f"{source_dir}/net_weights.parquet", target_dir)
    for name, (id_column, overrides) in EDGE_CASE_OVERRIDES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = table.slice(0, 50) if name == "documents" else table
        rows = [table.slice(0, 1).to_pylist()[0] | override for override in overrides]
        for new_id, row in enumerate(rows if id_column else [], start=BIG_ID):
            row[id_column] = type(row[id_column])(new_id)
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
