"""Standard corpus mixtures: the source-to-domain mapping and the sampling weights."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutover.functions.constants import look_up
from cutover.llm.mixing import MixtureConfig

# Curated sources by domain. All other sources default to ``web``.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8"),
    "science": ("src9", "src10"),
}

# The token budget equals the corpus size. Small leaf groups are upsampled towards their weights.
UPSAMPLED = MixtureConfig(
    weights={
        "domain": {"web": 5, "books": 2, "news": 2, "science": 1},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
        "source": {},
    },
    max_epochs=2,
)
# The same weights without upsampling, which requires a smaller token budget.
SINGLE_PASS = replace(UPSAMPLED, share=0.8, max_epochs=1)


def source_domain() -> Column:
    """Map the ``source`` column to its domain."""
    domain_by_source = {
        source: domain for domain, sources in DOMAINS.items() for source in sources
    }
    return F.coalesce(look_up(F.col("source"), domain_by_source), F.lit("web"))
