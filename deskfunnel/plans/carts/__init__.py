"""Cart analyses: product categories, category combinations and upselling."""
