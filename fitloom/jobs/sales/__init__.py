"""Jobs that process sales order line items."""
