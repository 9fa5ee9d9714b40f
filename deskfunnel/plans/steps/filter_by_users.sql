${delivery_outline} WHERE performer_type = 'User'
