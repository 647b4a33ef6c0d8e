from tests.support.fixtures import as_if_large, data, data_folder, spark

__all__ = ["as_if_large", "data", "data_folder", "spark"]
