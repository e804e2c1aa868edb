"""Check that task code is pickled by value, so executors do not need the library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from ferryline.llm import (
    conversation_repair,
    embedding_dedup,
    main_text,
    neighbours,
    periodic_runs,
)
from ferryline.llm.language_id import LanguageModel
from ferryline.llm.toxicity import ToxicityModel

EXECUTOR_FUNCTIONS = [
    conversation_repair._trace_edits,
    embedding_dedup._search_shard_pair,
    main_text._generate_synthetic_pages,
    main_text.extract_main_text_batch,
    neighbours._rerank,
    neighbours.CodeBook,
    periodic_runs._find_and_collapse_runs,
    LanguageModel,
    ToxicityModel,
]


def test_task_code_unpickles_without_library_installed():
    load_script = "import pickle, sys; sys.modules['ferryline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=cloudpickle.dumps(EXECUTOR_FUNCTIONS),
        check=True,
    )
