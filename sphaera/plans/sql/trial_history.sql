SELECT trial_id, epoch, epoch - 1 AS step, train_loss, train_acc, train_smape, train_nmae, train_mse, train_r2,
  val_loss, val_acc, val_smape, val_nmae, val_mse, val_r2, elapsed_min
FROM {{unique_epochs}}
