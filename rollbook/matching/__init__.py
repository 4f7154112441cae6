"""Entity resolution: match records that refer to the same entity but have different keys."""
