-- The price-model feature table keyed by id.
WITH {master}, {features}
SELECT * FROM features
