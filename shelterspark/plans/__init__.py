"""Jobs that compose the operators over stored tables and maintain the layers."""
