'{"id": "VARCHAR",
  "cart": {"total": "DOUBLE", "items": [{"sku": {"item": {"category": {"id": "VARCHAR"}}}}]},
  "data": {"userFields": [{"value": {"id": "VARCHAR"}}]},
  "status": {"id": "VARCHAR", "name": "VARCHAR"}}'
