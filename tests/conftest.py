from tests.support.fixtures import (
    awkward_dir,
    configure,
    empty_dir,
    sample_dir,
    spark,
    warehouse,
)

__all__ = ["awkward_dir", "configure", "empty_dir", "sample_dir", "spark", "warehouse"]
