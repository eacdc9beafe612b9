"""DuckDB SQL for the row counts of the datasets published by a full refresh."""

from civiclake.plans.cubes_sql import OBSERVATIONS
from civiclake.plans.indicators_sql import ALL_INDICATORS
from civiclake.plans.procedures_sql import CLEAN_PROCEDURES
from civiclake.plans.provenance_sql import SOURCE_INVENTORY
from civiclake.plans.quality_sql import PUBLISHED_CHECKS
from civiclake.plans.registry_sql import AUTHORITIES
from civiclake.plans.territories_sql import REGIONAL_COMPARISONS

PUBLISHED_ROW_COUNTS = f"""
SELECT 'authorities' AS dataset_name, 'clean' AS layer, count(*) AS row_count FROM ({AUTHORITIES})
UNION ALL SELECT 'legal_acts', 'clean', count(*) FROM legal_acts
UNION ALL SELECT 'legal_provisions', 'clean', count(*) FROM legal_provisions
UNION ALL SELECT 'administrative_procedures', 'clean', count(*) FROM ({CLEAN_PROCEDURES})
UNION ALL SELECT 'cube_observations', 'clean', count(*) FROM ({OBSERVATIONS})
UNION ALL SELECT 'source_inventory', 'processed', count(*) FROM ({SOURCE_INVENTORY})
UNION ALL SELECT 'indicators', 'processed', count(*) FROM ({ALL_INDICATORS})
UNION ALL SELECT 'territorial_comparisons', 'processed', count(*) FROM ({REGIONAL_COMPARISONS})
UNION ALL SELECT 'data_quality_report', 'quality', count(*) FROM ({PUBLISHED_CHECKS})
"""
