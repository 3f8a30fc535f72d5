"""Random forests for rating and visit mode, the latent factor model, and their serving bundle."""
