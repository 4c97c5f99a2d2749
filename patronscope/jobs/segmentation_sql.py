"""DuckDB SQL equivalent of the customer table written by the segmentation preparation job."""

from patronscope.queries.customers_sql import SEGMENTATION_FEATURES

PREPARED_CUSTOMERS = SEGMENTATION_FEATURES
