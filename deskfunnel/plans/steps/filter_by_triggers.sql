${delivery_outline} WHERE performer_type = 'OrderTriggerInterface'
