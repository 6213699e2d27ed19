from tests.conftest import data_root, odd, scratch, sf001, spark

__all__ = ["data_root", "odd", "scratch", "sf001", "spark"]
