"""Customer and buyer analytics: order activity, retention and identity resolution."""
