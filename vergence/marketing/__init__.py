"""Marketing analytics: ad spend, return on ad spend and organic search performance."""
