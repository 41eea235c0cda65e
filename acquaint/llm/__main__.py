"""CLI entry point for ``python -m acquaint.llm``, exposing the corpus reports as commands."""

import sys

from acquaint.cli import main
from acquaint.llm import reports

REPORTS_BY_TOPIC = {
    "Findings": (
        reports.quality_verdicts,
        reports.near_duplicates,
        reports.benchmark_leaks,
        reports.secret_findings,
        reports.licence_findings,
        reports.language_model_scores,
    ),
    "Training data": (
        reports.source_mix,
        reports.equal_shards,
        reports.token_stream,
        reports.chat_examples,
    ),
}

if __name__ == "__main__":
    sys.exit(main(topics=REPORTS_BY_TOPIC))
