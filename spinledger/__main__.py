from spinledger.cli import main

main()
