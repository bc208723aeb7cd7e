"""Command-line entry point that exposes the corpus jobs as subcommands."""

from morrowatt.cli import main
from morrowatt.llm import jobs

CLI_JOBS = (
    jobs.substring_dedup,
    jobs.jaccard_join,
    jobs.line_dedup,
    jobs.quality_classifier,
    jobs.quality_rules,
    jobs.toxicity,
    jobs.secret_scan,
    jobs.decontamination,
    jobs.source_mixing,
    jobs.sharding,
    jobs.license_scan,
    jobs.token_alignment,
    jobs.collocations,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in CLI_JOBS})
