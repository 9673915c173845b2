"""Writers for report tables: partitioned header CSV folders that read back exactly."""
